-- uses: cleaned_rows, kept_rows
SELECT later.source_order, later.patient_id, kept.source_order AS kept_source_order,
       coalesce(nullif(concat_ws(',',
           if(later.portal_status <> kept.portal_status, 'portal_status', NULL),
           if(later.birth_year_bin <> kept.birth_year_bin, 'birth_year_bin', NULL),
           if(later.smoking_group <> kept.smoking_group, 'smoking_group', NULL),
           if(later.omb_race <> kept.omb_race, 'omb_race', NULL),
           if(later.omb_ethnicity <> kept.omb_ethnicity, 'omb_ethnicity', NULL),
           if(later.first_race <> kept.first_race, 'first_race', NULL),
           if(later.sex_assigned_at_birth <> kept.sex_assigned_at_birth, 'sex_assigned_at_birth', NULL)
       ), ''), 'none') AS differing_fields,
       later.activated_flag = 1 AND kept.activated_flag = 0 AS activation_lost
FROM cleaned_rows AS later
JOIN kept_rows AS kept ON later.patient_id IS NOT DISTINCT FROM kept.patient_id
WHERE later.source_order > kept.source_order
