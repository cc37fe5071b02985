-- NULL and NaN counts per numeric column of the text-label table.
SELECT 'city_level' AS column_name, CAST(count_if(city_level IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'age' AS column_name, CAST(count_if(age IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_natl_roam' AS column_name, CAST(count_if(is_natl_roam IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_new_term' AS column_name, CAST(count_if(is_new_term IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'scr_sz' AS column_name, CAST(count_if(scr_sz IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(scr_sz)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'battery_vol' AS column_name, CAST(count_if(battery_vol IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_139_bill_read' AS column_name, CAST(count_if(is_139_bill_read IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'pck_brand_cd' AS column_name, CAST(count_if(pck_brand_cd IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'usr_star_cd' AS column_name, CAST(count_if(usr_star_cd IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_owe' AS column_name, CAST(count_if(is_owe IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_real_name_usr' AS column_name, CAST(count_if(is_real_name_usr IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_low_qty_usr' AS column_name, CAST(count_if(is_low_qty_usr IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_marry' AS column_name, CAST(count_if(is_marry IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_college_student' AS column_name, CAST(count_if(is_college_student IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_vnet_usr' AS column_name, CAST(count_if(is_vnet_usr IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_camera_ph' AS column_name, CAST(count_if(is_camera_ph IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_spt_volte_call' AS column_name, CAST(count_if(is_spt_volte_call IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'term_use_dur' AS column_name, CAST(count_if(term_use_dur IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'family_vnet' AS column_name, CAST(count_if(family_vnet IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'campus_vnet' AS column_name, CAST(count_if(campus_vnet IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_company_employee' AS column_name, CAST(count_if(is_company_employee IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_arpu' AS column_name, CAST(count_if(cm_arpu IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_arpu)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_use_flow' AS column_name, CAST(count_if(cm_use_flow IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_use_flow)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_call_tot_dur' AS column_name, CAST(count_if(cm_call_tot_dur IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_call_tot_dur)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_waln_flow' AS column_name, CAST(count_if(cm_waln_flow IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_waln_flow)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_pck_fixed_fee' AS column_name, CAST(count_if(cm_pck_fixed_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_pck_fixed_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_ivr_fee' AS column_name, CAST(count_if(cm_ivr_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_ivr_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_addvalue_fee' AS column_name, CAST(count_if(cm_addvalue_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_addvalue_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'last3_mon_avg_arpu' AS column_name, CAST(count_if(last3_mon_avg_arpu IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(last3_mon_avg_arpu)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'last3_mon_avg_fee' AS column_name, CAST(count_if(last3_mon_avg_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(last3_mon_avg_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'last6_mon_owe_cnt' AS column_name, CAST(count_if(last6_mon_owe_cnt IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'last6_mon_roam_cnt' AS column_name, CAST(count_if(last6_mon_roam_cnt IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_fee_bal_fee' AS column_name, CAST(count_if(cm_fee_bal_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_fee_bal_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_sms_fee' AS column_name, CAST(count_if(cm_sms_fee IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_sms_fee)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_sms_use_cnt' AS column_name, CAST(count_if(cm_sms_use_cnt IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'cm_owe_amt_sub' AS column_name, CAST(count_if(cm_owe_amt_sub IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan(cm_owe_amt_sub)) AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'is_fins_face_rec' AS column_name, CAST(count_if(is_fins_face_rec IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app1' AS column_name, CAST(count_if(app1 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app1_uniq' AS column_name, CAST(count_if(app1_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app5' AS column_name, CAST(count_if(app5 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app5_uniq' AS column_name, CAST(count_if(app5_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app6' AS column_name, CAST(count_if(app6 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app6_uniq' AS column_name, CAST(count_if(app6_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app9' AS column_name, CAST(count_if(app9 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app9_uniq' AS column_name, CAST(count_if(app9_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app10' AS column_name, CAST(count_if(app10 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app10_uniq' AS column_name, CAST(count_if(app10_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app13' AS column_name, CAST(count_if(app13 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app13_uniq' AS column_name, CAST(count_if(app13_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app15' AS column_name, CAST(count_if(app15 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app15_uniq' AS column_name, CAST(count_if(app15_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app22' AS column_name, CAST(count_if(app22 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app22_uniq' AS column_name, CAST(count_if(app22_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app27' AS column_name, CAST(count_if(app27 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app27_uniq' AS column_name, CAST(count_if(app27_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app30' AS column_name, CAST(count_if(app30 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app30_uniq' AS column_name, CAST(count_if(app30_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app33' AS column_name, CAST(count_if(app33 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app33_uniq' AS column_name, CAST(count_if(app33_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app37' AS column_name, CAST(count_if(app37 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app37_uniq' AS column_name, CAST(count_if(app37_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app40' AS column_name, CAST(count_if(app40 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app40_uniq' AS column_name, CAST(count_if(app40_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app44' AS column_name, CAST(count_if(app44 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app44_uniq' AS column_name, CAST(count_if(app44_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app50' AS column_name, CAST(count_if(app50 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app50_uniq' AS column_name, CAST(count_if(app50_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app61' AS column_name, CAST(count_if(app61 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app61_uniq' AS column_name, CAST(count_if(app61_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app73' AS column_name, CAST(count_if(app73 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app73_uniq' AS column_name, CAST(count_if(app73_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app88' AS column_name, CAST(count_if(app88 IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
UNION ALL
SELECT 'app88_uniq' AS column_name, CAST(count_if(app88_uniq IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan FROM subscriber_snapshot
