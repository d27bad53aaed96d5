-- uses: dim_seller
SELECT * FROM dim_seller
