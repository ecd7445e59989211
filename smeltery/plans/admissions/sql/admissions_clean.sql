-- Each kept value is tidied as a cell of text, and the cells are then put back into typed columns.
WITH kept AS (SELECT * EXCLUDE (duplicate_status) FROM {{admissions_label_duplicates}} WHERE duplicate_status = 'Unique'),
     dated AS (WITH heart_data AS (FROM kept) FROM {{dated_admissions}}),
     cells AS (
         SELECT stay, column_name, trim(value, ' ') AS entry,
                CASE WHEN column_name = 'age' THEN if(try_cast(entry AS INT) BETWEEN 0 AND 120, entry, NULL)
                     WHEN column_name = 'gender' THEN if(upper(entry) IN ('F', 'M'), upper(entry), NULL)
                     WHEN column_name SIMILAR TO 'hb|tlc|platelets|glucose|urea|creatinine|bnp|ef'
                         THEN if(entry SIMILAR TO '[0-9]{1,9}(\.[0-9]{1,9})?', entry, NULL)
                     WHEN column_name SIMILAR TO 'sno|mrd_no|do[ad]|rural|type_of_.*|month_year|duration_.*|outcome'
                         THEN value
                     WHEN entry IN ('0', '1') THEN entry END AS tidy
         FROM (SELECT [mrd_no, doa, dod] AS stay, COLUMNS(*)::TEXT FROM kept)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stay))))
     ),
     stays AS (
         SELECT stay, map(list(column_name), list(tidy)) AS v,
                count(*) FILTER (entry <> '' AND tidy IS NULL) AS discards
         FROM cells GROUP BY stay
     )
SELECT sno, mrd_no, doa, dod, v.age::INT age, v.gender gender, rural, type_of_admission, month_year,
       duration_of_stay, duration_of_intensive_unit_stay, outcome,
       v.smoking::BOOL smoking, v.alcohol::BOOL alcohol, v.dm::BOOL dm, v.htn::BOOL htn, v.cad::BOOL cad,
       v.prior_cmp::BOOL prior_cmp, v.ckd::BOOL ckd, v.hb::DOUBLE hb, v.tlc::DOUBLE tlc,
       v.platelets::DOUBLE platelets, v.glucose::DOUBLE glucose, v.urea::DOUBLE urea,
       v.creatinine::DOUBLE creatinine, v.bnp::DOUBLE bnp,
       v.raised_cardiac_enzymes::BOOL raised_cardiac_enzymes, v.ef::DOUBLE ef,
       v.severe_anaemia::BOOL severe_anaemia, v.anaemia::BOOL anaemia, v.stable_angina::BOOL stable_angina,
       v.acs::BOOL acs, v.stemi::BOOL stemi, v.atypical_chest_pain::BOOL atypical_chest_pain,
       v.heart_failure::BOOL heart_failure, v.hfref::BOOL hfref, v.hfnef::BOOL hfnef, v.valvular::BOOL valvular,
       v.chb::BOOL chb, v.sss::BOOL sss, v.aki::BOOL aki, v.cva_infract::BOOL cva_infract,
       v.cva_bleed::BOOL cva_bleed, v.af::BOOL af, v.vt::BOOL vt, v.psvt::BOOL psvt,
       v.congenital::BOOL congenital, v.uti::BOOL uti,
       v.neuro_cardiogenic_syncope::BOOL neuro_cardiogenic_syncope, v.orthostatic::BOOL orthostatic,
       v.infective_endocarditis::BOOL infective_endocarditis, v.dvt::BOOL dvt,
       v.cardiogenic_shock::BOOL cardiogenic_shock, v.shock::BOOL shock,
       v.pulmonary_embolism::BOOL pulmonary_embolism, v.chest_infection::BOOL chest_infection,
       admitted, discharged,
       (discards + if(trim(doa, ' ') <> '' AND admitted IS NULL, 1, 0)
                 + if(trim(dod, ' ') <> '' AND discharged IS NULL, 1, 0))::INT AS discarded_values,
       coalesce(abs(duration_of_stay - avg(duration_of_stay) OVER ())
                / nullif(stddev_samp(duration_of_stay) OVER (), 0) > 3, false) AS stay_outlier
FROM dated JOIN stays ON stay IS NOT DISTINCT FROM [mrd_no, doa, dod]
