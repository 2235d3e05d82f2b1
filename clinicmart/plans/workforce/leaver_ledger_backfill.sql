-- uses: leaver_candidates
SELECT employee_id, midnight::DATE AS reported_on, leaver_date
FROM leaver_candidates
JOIN employees USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY midnight, leaver_date) = 1
