-- Refund lines per clinic and month, with their share of positive sales.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
g AS (
  SELECT clinic_tk, year, month,
         count(*) FILTER (WHERE unit_sale < 0) AS refund_lines,
         CAST(sum(unit_sale) FILTER (WHERE unit_sale < 0) AS DECIMAL(22,2)) AS refund_amount,
         CAST(sum(unit_sale) FILTER (WHERE unit_sale > 0) AS DECIMAL(22,2)) AS gross_sale
  FROM sd GROUP BY ALL
)
SELECT g.clinic_tk, c.clinic_name, g.year, g.month, g.refund_lines, g.refund_amount, g.gross_sale,
       CASE WHEN g.gross_sale IS NULL OR g.gross_sale = 0 THEN NULL
            ELSE -CAST(g.refund_amount AS DOUBLE) / CAST(g.gross_sale AS DOUBLE) END AS refund_share
FROM g LEFT JOIN d_clinic c ON c.clinic_tk = g.clinic_tk
WHERE g.refund_lines > 0
