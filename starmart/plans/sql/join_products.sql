-- uses: lines fact
SELECT j.* EXCLUDE (rev_raw, cost_raw) FROM j
