-- uses: place_reply_clean
SELECT * FROM place_reply_clean WHERE strpos(region, country) > 0
