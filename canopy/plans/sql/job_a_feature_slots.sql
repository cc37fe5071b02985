-- Feature slots: model-row columns other than key, label and brand, then brand_index.
SELECT CAST(slot AS INTEGER) AS slot, feature FROM (VALUES (0, 'pck_brand_cd'), (1, 'usr_star_cd'), (2, 'is_owe'), (3, 'is_real_name_usr'), (4, 'is_low_qty_usr'), (5, 'is_marry'), (6, 'is_college_student'), (7, 'is_vnet_usr'), (8, 'is_camera_ph'), (9, 'is_spt_volte_call'), (10, 'term_use_dur'), (11, 'family_vnet'), (12, 'campus_vnet'), (13, 'is_company_employee'), (14, 'cm_arpu'), (15, 'cm_use_flow'), (16, 'cm_call_tot_dur'), (17, 'cm_waln_flow'), (18, 'cm_pck_fixed_fee'), (19, 'cm_ivr_fee'), (20, 'cm_addvalue_fee'), (21, 'last3_mon_avg_arpu'), (22, 'last3_mon_avg_fee'), (23, 'last6_mon_owe_cnt'), (24, 'last6_mon_roam_cnt'), (25, 'cm_fee_bal_fee'), (26, 'cm_sms_fee'), (27, 'cm_sms_use_cnt'), (28, 'cm_owe_amt_sub'), (29, 'is_fins_face_rec'), (30, 'app5'), (31, 'app5_uniq'), (32, 'app6'), (33, 'app6_uniq'), (34, 'app9'), (35, 'app9_uniq'), (36, 'app10'), (37, 'app10_uniq'), (38, 'app15'), (39, 'app15_uniq'), (40, 'app27'), (41, 'app27_uniq'), (42, 'app33'), (43, 'app33_uniq'), (44, 'app50'), (45, 'app50_uniq'), (46, 'app73'), (47, 'app73_uniq'), (48, 'brand_index')) AS s(slot, feature)
