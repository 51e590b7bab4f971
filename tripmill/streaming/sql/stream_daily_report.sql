-- However the rows arrive, the stream ends where a full build would.
SELECT * FROM ${daily_report}
