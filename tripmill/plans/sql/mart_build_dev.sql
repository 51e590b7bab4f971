SELECT * FROM ${monthly_zone_revenue} WHERE revenue_month = '2019-01-01'
