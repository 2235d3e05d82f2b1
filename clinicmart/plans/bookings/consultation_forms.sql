SELECT referral_id, form.form_name, form.form_version, form.form_status, form.created_at
FROM (SELECT referral_id, unnest(forms) AS form FROM referrals WHERE lower(rtrim(created_by)) = 'portal_api')
WHERE lower(rtrim(form.form_name)) = 'consultation assessment'
    AND form.rie IS NOT TRUE AND form.created_at >= TIMESTAMP '2025-04-01'
