-- Recorded expenses plus each valid, not yet recorded form entry once: month
-- and amount present, amount >= 0, category exactly one of the five allowed.
WITH valid AS (
    SELECT DISTINCT ON (entry_id) entry_id, property_id, month, category, amount, note, created_by, created_at
    FROM expense_entries
    WHERE month IS NOT NULL AND amount IS NOT NULL AND amount >= 0
      AND category IN ('cleaning', 'linen', 'maintenance', 'utilities', 'other')
    ORDER BY entry_id, property_id NULLS FIRST, month NULLS FIRST, category NULLS FIRST,
             amount NULLS FIRST, note NULLS FIRST, created_by NULLS FIRST, created_at NULLS FIRST
)
SELECT id, property_id, month, category, amount, note, created_by, created_at FROM expenses
UNION ALL
SELECT v.entry_id AS id, v.property_id, CAST(date_trunc('month', v.month) AS DATE) AS month, v.category,
       v.amount, v.note, v.created_by, v.created_at
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM expenses e WHERE e.id = v.entry_id)
