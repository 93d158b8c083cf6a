-- Every line of the snapshot of the day before the run, repeats kept.
SELECT * EXCLUDE (ds) FROM order_lines WHERE ds = '20250831'
