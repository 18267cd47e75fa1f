-- uses: traced_stores
SELECT store_code, store_name, pincode, state, city, row_count
FROM traced_stores
