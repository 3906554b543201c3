-- uses: ads_landed
SELECT campaign_id, campaign_name, campaign_type, campaign_status FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY date_day DESC NULLS LAST, campaign_name DESC NULLS LAST,
                               campaign_type DESC NULLS LAST, campaign_status DESC NULLS LAST) AS rn
  FROM ads_landed) WHERE rn = 1
