-- uses: raw_numbers
SELECT * FROM raw_numbers WHERE table_name = 'route_monthly'
