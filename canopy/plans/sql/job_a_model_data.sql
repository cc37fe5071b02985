-- Model rows of the text-label table: kept columns zero-filled, then brand and the parsed label.
SELECT mbl_no,
       coalesce(pck_brand_cd, 0) AS pck_brand_cd,
       coalesce(usr_star_cd, 0) AS usr_star_cd,
       coalesce(is_owe, 0) AS is_owe,
       coalesce(is_real_name_usr, 0) AS is_real_name_usr,
       coalesce(is_low_qty_usr, 0) AS is_low_qty_usr,
       coalesce(is_marry, 0) AS is_marry,
       coalesce(is_college_student, 0) AS is_college_student,
       coalesce(is_vnet_usr, 0) AS is_vnet_usr,
       coalesce(is_camera_ph, 0) AS is_camera_ph,
       coalesce(is_spt_volte_call, 0) AS is_spt_volte_call,
       coalesce(term_use_dur, 0) AS term_use_dur,
       coalesce(family_vnet, 0) AS family_vnet,
       coalesce(campus_vnet, 0) AS campus_vnet,
       coalesce(is_company_employee, 0) AS is_company_employee,
       CASE WHEN cm_arpu IS NULL OR isnan(cm_arpu) THEN 0 ELSE cm_arpu END AS cm_arpu,
       CASE WHEN cm_use_flow IS NULL OR isnan(cm_use_flow) THEN 0 ELSE cm_use_flow END AS cm_use_flow,
       CASE WHEN cm_call_tot_dur IS NULL OR isnan(cm_call_tot_dur) THEN 0 ELSE cm_call_tot_dur END AS cm_call_tot_dur,
       CASE WHEN cm_waln_flow IS NULL OR isnan(cm_waln_flow) THEN 0 ELSE cm_waln_flow END AS cm_waln_flow,
       CASE WHEN cm_pck_fixed_fee IS NULL OR isnan(cm_pck_fixed_fee) THEN 0 ELSE cm_pck_fixed_fee END AS cm_pck_fixed_fee,
       CASE WHEN cm_ivr_fee IS NULL OR isnan(cm_ivr_fee) THEN 0 ELSE cm_ivr_fee END AS cm_ivr_fee,
       CASE WHEN cm_addvalue_fee IS NULL OR isnan(cm_addvalue_fee) THEN 0 ELSE cm_addvalue_fee END AS cm_addvalue_fee,
       CASE WHEN last3_mon_avg_arpu IS NULL OR isnan(last3_mon_avg_arpu) THEN 0 ELSE last3_mon_avg_arpu END AS last3_mon_avg_arpu,
       CASE WHEN last3_mon_avg_fee IS NULL OR isnan(last3_mon_avg_fee) THEN 0 ELSE last3_mon_avg_fee END AS last3_mon_avg_fee,
       coalesce(last6_mon_owe_cnt, 0) AS last6_mon_owe_cnt,
       coalesce(last6_mon_roam_cnt, 0) AS last6_mon_roam_cnt,
       CASE WHEN cm_fee_bal_fee IS NULL OR isnan(cm_fee_bal_fee) THEN 0 ELSE cm_fee_bal_fee END AS cm_fee_bal_fee,
       CASE WHEN cm_sms_fee IS NULL OR isnan(cm_sms_fee) THEN 0 ELSE cm_sms_fee END AS cm_sms_fee,
       coalesce(cm_sms_use_cnt, 0) AS cm_sms_use_cnt,
       CASE WHEN cm_owe_amt_sub IS NULL OR isnan(cm_owe_amt_sub) THEN 0 ELSE cm_owe_amt_sub END AS cm_owe_amt_sub,
       coalesce(is_fins_face_rec, 0) AS is_fins_face_rec,
       coalesce(app5, 0) AS app5,
       coalesce(app5_uniq, 0) AS app5_uniq,
       coalesce(app6, 0) AS app6,
       coalesce(app6_uniq, 0) AS app6_uniq,
       coalesce(app9, 0) AS app9,
       coalesce(app9_uniq, 0) AS app9_uniq,
       coalesce(app10, 0) AS app10,
       coalesce(app10_uniq, 0) AS app10_uniq,
       coalesce(app15, 0) AS app15,
       coalesce(app15_uniq, 0) AS app15_uniq,
       coalesce(app27, 0) AS app27,
       coalesce(app27_uniq, 0) AS app27_uniq,
       coalesce(app33, 0) AS app33,
       coalesce(app33_uniq, 0) AS app33_uniq,
       coalesce(app50, 0) AS app50,
       coalesce(app50_uniq, 0) AS app50_uniq,
       coalesce(app73, 0) AS app73,
       coalesce(app73_uniq, 0) AS app73_uniq,
       CASE WHEN term_brand IS NULL THEN '未知品牌' WHEN term_brand IN (SELECT brand FROM brand_allow) THEN term_brand ELSE '小品牌' END AS brand,
       CASE WHEN regexp_full_match(trim(label), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(label), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS label
FROM subscriber_snapshot
