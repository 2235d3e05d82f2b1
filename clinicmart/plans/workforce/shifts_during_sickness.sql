-- uses: sickness_spells
SELECT employee_id, time_entry_id, time_start, time_end, net_hours, pay_amount, spell_start, spell_end
FROM pay_summary
JOIN sickness_spells USING (employee_id)
WHERE pay_amount > 0 AND time_start >= spell_start AND time_start < spell_end
