-- newflag from the activity count: active 0, inactive 1, junk NULL.
SELECT mbl_no, flag, CASE WHEN flag > 0 THEN 0 WHEN flag = 0 THEN 1 END AS newflag FROM subscriber_flags
