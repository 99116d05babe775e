SELECT
    udi,
    machine_type,
    air_temp_k,
    process_temp_k,
    speed_rpm,
    torque_nm,
    tool_wear_min,
    process_temp_k - air_temp_k AS temp_diff_k,
    torque_nm * speed_rpm * pi() / 30 AS power_w,
    torque_nm * tool_wear_min AS torque_x_wear,
    machine_failure
FROM ${finite_readings}
WHERE machine_failure IN (0, 1)
