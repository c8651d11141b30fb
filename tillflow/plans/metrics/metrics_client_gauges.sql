-- uses: first_matches
SELECT * EXCLUDE (family) FROM first_matches WHERE family = 'client'
