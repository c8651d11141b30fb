-- Every distinct sample as the first of all rules that matches it names it.
-- uses: rule_matches
SELECT * EXCLUDE (place) FROM rule_matches QUALIFY place = min(place) OVER (PARTITION BY bean)
