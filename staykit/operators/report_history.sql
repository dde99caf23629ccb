-- The 24 latest reports per property (NULL property its own group).
SELECT property_id, month, id, strftime(month, '%B %Y') AS month_label, pdf_url,
       pdf_url IS NOT NULL AS has_pdf, emailed_at
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY month DESC, id DESC) AS rn
      FROM monthly_reports)
WHERE rn <= 24
