-- Source columns not on job B's deny-list, in source order.
SELECT mbl_no, pck_brand_cd, usr_star_cd, is_owe, is_real_name_usr, is_low_qty_usr, is_marry, is_college_student, is_vnet_usr, is_camera_ph, is_spt_volte_call, term_use_dur, family_vnet, campus_vnet, is_company_employee, cm_arpu, cm_use_flow, cm_call_tot_dur, cm_waln_flow, cm_pck_fixed_fee, cm_ivr_fee, cm_addvalue_fee, last3_mon_avg_arpu, last3_mon_avg_fee, last6_mon_owe_cnt, last6_mon_roam_cnt, cm_sms_fee, cm_owe_amt_sub, is_fins_face_rec, app1, app1_uniq, app5, app5_uniq, app9, app9_uniq, app13, app13_uniq, app15, app15_uniq, app27, app27_uniq, app33, app33_uniq, app50, app50_uniq, app88, app88_uniq
FROM subscriber_flags
