WITH t AS (
  SELECT source_file, NULLIF(TRIM(user_id), '') IS NULL AS blank_user,
         COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NULL AS bad_timestamp,
         FALSE AS missing_type, FALSE AS missing_purpose, FALSE AS bad_amount, FALSE AS bad_points, FALSE AS missing_promo
  FROM app_users
  UNION ALL
  SELECT source_file, NULLIF(TRIM(user_id), '') IS NULL,
         COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NULL,
         type IS NULL, FALSE, FALSE, FALSE, FALSE
  FROM app_activity
  UNION ALL
  SELECT source_file, NULLIF(TRIM(user_id), '') IS NULL,
         COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NULL,
         FALSE, purpose IS NULL,
         NOT COALESCE(regexp_full_match(TRIM(REPLACE(UPPER(TRIM(amount)), 'SGD', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND TRY_CAST(TRIM(REPLACE(UPPER(TRIM(amount)), 'SGD', '')) AS DECIMAL(12,2)) IS NOT NULL, FALSE),
         NOT COALESCE(regexp_full_match(TRIM(points), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND TRY_CAST(trunc(TRY_CAST(TRIM(points) AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL, FALSE),
         FALSE
  FROM app_payments
  UNION ALL
  SELECT source_file, NULLIF(TRIM(user_id), '') IS NULL,
         COALESCE(TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(TRIM(created_date), '%Y-%m-%d')) IS NULL,
         type IS NULL, FALSE, FALSE,
         NOT COALESCE(regexp_full_match(TRIM(point_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND TRY_CAST(trunc(TRY_CAST(TRIM(point_amount) AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL, FALSE),
         FALSE
  FROM point_moves
  UNION ALL
  SELECT source_file, NULLIF(TRIM(user_id), '') IS NULL,
         COALESCE(TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d %H:%M:%S'),
                  TRY_STRPTIME(TRIM(CASE WHEN file_kind = 'promocode' THEN activated_date ELSE created_date END), '%Y-%m-%d')) IS NULL,
         FALSE, FALSE, FALSE,
         NOT COALESCE(regexp_full_match(TRIM(point), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      AND TRY_CAST(trunc(TRY_CAST(TRIM(point) AS DECIMAL(38,18))) AS BIGINT) IS NOT NULL, FALSE),
         file_kind IN ('promocode', 'reload') AND promo_type IS NOT DISTINCT FROM NULL
  FROM bonus_redeems
),
totals AS (SELECT source_file, count(*) AS rows_total FROM t GROUP BY 1),
long AS (
  SELECT source_file, 'blank_user' AS reason, count(*) FILTER (WHERE blank_user) AS n FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'bad_timestamp', count(*) FILTER (WHERE bad_timestamp) FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'missing_type', count(*) FILTER (WHERE missing_type) FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'missing_purpose', count(*) FILTER (WHERE missing_purpose) FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'bad_amount', count(*) FILTER (WHERE bad_amount) FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'bad_points', count(*) FILTER (WHERE bad_points) FROM t GROUP BY 1
  UNION ALL SELECT source_file, 'missing_promo', count(*) FILTER (WHERE missing_promo) FROM t GROUP BY 1)
SELECT long.source_file, reason, n AS rows_failed, rows_total
FROM long JOIN totals USING (source_file) WHERE n > 0
