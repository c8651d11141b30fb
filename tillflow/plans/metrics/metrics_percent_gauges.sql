-- uses: rule_matches
SELECT * EXCLUDE (family, place) FROM rule_matches WHERE family = 'percent'
QUALIFY place = min(place) OVER (PARTITION BY bean)
