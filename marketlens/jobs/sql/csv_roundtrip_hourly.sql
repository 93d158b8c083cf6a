-- The intraday lines unchanged after a CSV round trip.
SELECT * FROM order_lines_hourly
