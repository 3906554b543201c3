-- uses: detected_changes
SELECT metric, current, previous, abs_change, pct_change, direction, significance, impact_rank FROM detected_changes
