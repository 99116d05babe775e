SELECT DISTINCT * REPLACE (
    CASE WHEN isfinite(air_temp_k) THEN air_temp_k END AS air_temp_k,
    CASE WHEN isfinite(process_temp_k) THEN process_temp_k END AS process_temp_k,
    CASE WHEN isfinite(torque_nm) THEN torque_nm END AS torque_nm
)
FROM machine_readings
