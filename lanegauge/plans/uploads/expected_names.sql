SELECT unnest([
    'reporting_date', 'destination_city', 'seller_type', 'payment_type', 'PHin', 'conv_num',
    'zero_attempt_num', 'fm_created', 'fm_picked', 'fm_d0_picked', 'DHin', 'D0_OFD',
    'First_attempt_delivered', 'fac_deno', 'total_delivered_attempts', 'total_attempts',
    'rfr_num', 'rfr_deno', 'Breach_Num', 'Breach_Den', 'breach_plus1_num'
]) AS name
