-- Fitted in two simple regressions: first take the miles out of minutes and fare, then relate what is left.
WITH usable AS (
    SELECT service_type, trip_distance::DOUBLE AS miles, trip_duration_minutes AS minutes, fare_amount::DOUBLE AS fare
    FROM ${fct_trips}
    WHERE rate_code_id = 1 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_minutes BETWEEN 1 AND 180
),
training AS (
    SELECT *, minutes - miles * nullif(regr_slope(minutes, miles) OVER (PARTITION BY service_type), 'NaN'::DOUBLE)
                  AS own_minutes
    FROM usable
    WHERE fare > 0 AND fare < 500
),
minute_rates AS (
    SELECT service_type,
           if(var_pop(own_minutes) > 1e-12 * var_pop(minutes), regr_slope(fare, own_minutes), NULL) AS per_minute
    FROM training
    GROUP BY ALL
),
tariffs AS (
    SELECT service_type, count(*) AS training_trips, regr_intercept(fare - per_minute * minutes, miles) AS base_fare,
           regr_slope(fare - per_minute * minutes, miles) AS per_mile, per_minute
    FROM training JOIN minute_rates USING (service_type)
    GROUP BY ALL
)
SELECT service_type, training_trips, base_fare, per_mile, per_minute,
       sqrt(avg((fitted - fare) ** 2) FILTER (fare > 0 AND fare < 500)) AS rmse,
       count(*) FILTER (fare = 0) AS zero_fare_trips, sum(fitted * (fare = 0)::INTEGER) AS missing_fare
FROM (
    SELECT *, base_fare + per_mile * miles + per_minute * minutes AS fitted
    FROM tariffs JOIN usable USING (service_type)
)
GROUP BY ALL
