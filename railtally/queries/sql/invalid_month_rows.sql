-- uses: typed_route_rows
SELECT * FROM route_monthly ANTI JOIN typed_route_rows USING (_row_hash)
