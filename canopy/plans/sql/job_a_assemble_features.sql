-- One row per model row and slot: the assembled value (brand as its index).
WITH m AS (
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
), c AS (SELECT CASE WHEN term_brand IS NULL THEN '未知品牌' WHEN term_brand IN (SELECT brand FROM brand_allow) THEN term_brand ELSE '小品牌' END AS brand, count(*) AS n_rows FROM subscriber_snapshot GROUP BY 1),
ib AS (SELECT brand, row_number() OVER (ORDER BY n_rows DESC, brand) - 1 AS brand_index FROM c),
e AS (SELECT m.*, ib.brand_index FROM m JOIN ib USING (brand)),
slots AS (SELECT * FROM (VALUES (0, 'pck_brand_cd'), (1, 'usr_star_cd'), (2, 'is_owe'), (3, 'is_real_name_usr'), (4, 'is_low_qty_usr'), (5, 'is_marry'), (6, 'is_college_student'), (7, 'is_vnet_usr'), (8, 'is_camera_ph'), (9, 'is_spt_volte_call'), (10, 'term_use_dur'), (11, 'family_vnet'), (12, 'campus_vnet'), (13, 'is_company_employee'), (14, 'cm_arpu'), (15, 'cm_use_flow'), (16, 'cm_call_tot_dur'), (17, 'cm_waln_flow'), (18, 'cm_pck_fixed_fee'), (19, 'cm_ivr_fee'), (20, 'cm_addvalue_fee'), (21, 'last3_mon_avg_arpu'), (22, 'last3_mon_avg_fee'), (23, 'last6_mon_owe_cnt'), (24, 'last6_mon_roam_cnt'), (25, 'cm_fee_bal_fee'), (26, 'cm_sms_fee'), (27, 'cm_sms_use_cnt'), (28, 'cm_owe_amt_sub'), (29, 'is_fins_face_rec'), (30, 'app5'), (31, 'app5_uniq'), (32, 'app6'), (33, 'app6_uniq'), (34, 'app9'), (35, 'app9_uniq'), (36, 'app10'), (37, 'app10_uniq'), (38, 'app15'), (39, 'app15_uniq'), (40, 'app27'), (41, 'app27_uniq'), (42, 'app33'), (43, 'app33_uniq'), (44, 'app50'), (45, 'app50_uniq'), (46, 'app73'), (47, 'app73_uniq'), (48, 'brand_index')) AS s(slot, feature)),
wide AS (SELECT mbl_no, CAST(pck_brand_cd AS DOUBLE) AS pck_brand_cd, CAST(usr_star_cd AS DOUBLE) AS usr_star_cd, CAST(is_owe AS DOUBLE) AS is_owe, CAST(is_real_name_usr AS DOUBLE) AS is_real_name_usr, CAST(is_low_qty_usr AS DOUBLE) AS is_low_qty_usr, CAST(is_marry AS DOUBLE) AS is_marry, CAST(is_college_student AS DOUBLE) AS is_college_student, CAST(is_vnet_usr AS DOUBLE) AS is_vnet_usr, CAST(is_camera_ph AS DOUBLE) AS is_camera_ph, CAST(is_spt_volte_call AS DOUBLE) AS is_spt_volte_call, CAST(term_use_dur AS DOUBLE) AS term_use_dur, CAST(family_vnet AS DOUBLE) AS family_vnet, CAST(campus_vnet AS DOUBLE) AS campus_vnet, CAST(is_company_employee AS DOUBLE) AS is_company_employee, CAST(cm_arpu AS DOUBLE) AS cm_arpu, CAST(cm_use_flow AS DOUBLE) AS cm_use_flow, CAST(cm_call_tot_dur AS DOUBLE) AS cm_call_tot_dur, CAST(cm_waln_flow AS DOUBLE) AS cm_waln_flow, CAST(cm_pck_fixed_fee AS DOUBLE) AS cm_pck_fixed_fee, CAST(cm_ivr_fee AS DOUBLE) AS cm_ivr_fee, CAST(cm_addvalue_fee AS DOUBLE) AS cm_addvalue_fee, CAST(last3_mon_avg_arpu AS DOUBLE) AS last3_mon_avg_arpu, CAST(last3_mon_avg_fee AS DOUBLE) AS last3_mon_avg_fee, CAST(last6_mon_owe_cnt AS DOUBLE) AS last6_mon_owe_cnt, CAST(last6_mon_roam_cnt AS DOUBLE) AS last6_mon_roam_cnt, CAST(cm_fee_bal_fee AS DOUBLE) AS cm_fee_bal_fee, CAST(cm_sms_fee AS DOUBLE) AS cm_sms_fee, CAST(cm_sms_use_cnt AS DOUBLE) AS cm_sms_use_cnt, CAST(cm_owe_amt_sub AS DOUBLE) AS cm_owe_amt_sub, CAST(is_fins_face_rec AS DOUBLE) AS is_fins_face_rec, CAST(app5 AS DOUBLE) AS app5, CAST(app5_uniq AS DOUBLE) AS app5_uniq, CAST(app6 AS DOUBLE) AS app6, CAST(app6_uniq AS DOUBLE) AS app6_uniq, CAST(app9 AS DOUBLE) AS app9, CAST(app9_uniq AS DOUBLE) AS app9_uniq, CAST(app10 AS DOUBLE) AS app10, CAST(app10_uniq AS DOUBLE) AS app10_uniq, CAST(app15 AS DOUBLE) AS app15, CAST(app15_uniq AS DOUBLE) AS app15_uniq, CAST(app27 AS DOUBLE) AS app27, CAST(app27_uniq AS DOUBLE) AS app27_uniq, CAST(app33 AS DOUBLE) AS app33, CAST(app33_uniq AS DOUBLE) AS app33_uniq, CAST(app50 AS DOUBLE) AS app50, CAST(app50_uniq AS DOUBLE) AS app50_uniq, CAST(app73 AS DOUBLE) AS app73, CAST(app73_uniq AS DOUBLE) AS app73_uniq, CAST(brand_index AS DOUBLE) AS brand_index FROM e),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (mbl_no)) INTO NAME feature VALUE value),
d AS (SELECT DISTINCT feature, value FROM long),
cats AS (SELECT feature FROM d GROUP BY feature HAVING count(*) <= 10),
iv AS (SELECT d.feature, d.value,
              row_number() OVER (PARTITION BY d.feature ORDER BY (d.value <> 0), d.value) - 1 AS category_index
       FROM d JOIN cats USING (feature))
SELECT l.mbl_no, CAST(s.slot AS INTEGER) AS slot, l.value
FROM long l JOIN slots s USING (feature)
