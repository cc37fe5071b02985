-- Feature slots: model-row columns other than key, label and brand, then brand_index.
SELECT CAST(slot AS INTEGER) AS slot, feature FROM (VALUES (0, 'pck_brand_cd'), (1, 'usr_star_cd'), (2, 'is_owe'), (3, 'is_real_name_usr'), (4, 'is_low_qty_usr'), (5, 'is_marry'), (6, 'is_college_student'), (7, 'is_vnet_usr'), (8, 'is_camera_ph'), (9, 'is_spt_volte_call'), (10, 'term_use_dur'), (11, 'family_vnet'), (12, 'campus_vnet'), (13, 'is_company_employee'), (14, 'cm_arpu'), (15, 'cm_use_flow'), (16, 'cm_call_tot_dur'), (17, 'cm_waln_flow'), (18, 'cm_pck_fixed_fee'), (19, 'cm_ivr_fee'), (20, 'cm_addvalue_fee'), (21, 'last3_mon_avg_arpu'), (22, 'last3_mon_avg_fee'), (23, 'last6_mon_owe_cnt'), (24, 'last6_mon_roam_cnt'), (25, 'cm_sms_fee'), (26, 'cm_owe_amt_sub'), (27, 'is_fins_face_rec'), (28, 'app1'), (29, 'app1_uniq'), (30, 'app5'), (31, 'app5_uniq'), (32, 'app9'), (33, 'app9_uniq'), (34, 'app13'), (35, 'app13_uniq'), (36, 'app15'), (37, 'app15_uniq'), (38, 'app27'), (39, 'app27_uniq'), (40, 'app33'), (41, 'app33_uniq'), (42, 'app50'), (43, 'app50_uniq'), (44, 'app88'), (45, 'app88_uniq'), (46, 'brand_index')) AS s(slot, feature)
