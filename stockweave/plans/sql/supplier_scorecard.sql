-- Lots, clean and flagged lots and defect percentage per supplier, worst first.
WITH a AS (
  SELECT supplier_id, count(*) AS lots,
         count(*) FILTER (WHERE qa_inspection_status = 'PASSED_CLEAN') AS passed_clean_lots,
         count(*) FILTER (WHERE qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL') AS flagged_harmful_lots
  FROM batch_lots GROUP BY supplier_id)
SELECT a.supplier_id, s.facility_name, a.lots, a.passed_clean_lots, a.flagged_harmful_lots,
       round(100.0 * a.flagged_harmful_lots / a.lots, 2) AS defect_rate_pct
FROM a LEFT JOIN suppliers s ON s.supplier_id = a.supplier_id
ORDER BY defect_rate_pct DESC, a.supplier_id
