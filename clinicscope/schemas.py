"""Declared schemas of the warehouse and ledger tables.

Readers check each table against these: a missing column is an error, and every
column is cast to its declared type so that downstream arithmetic and joins see
the same types whatever the source wrote.
"""

from __future__ import annotations

from pyspark.sql import types as T

F_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("practice_tk", T.LongType()),
        T.StructField("clinic_tk", T.LongType()),
        T.StructField("customer_tk", T.LongType()),
        T.StructField("product_tk", T.LongType()),
        T.StructField("user_tk", T.LongType()),
        T.StructField("patient_tk", T.LongType()),
        T.StructField("invoice_date_tk", T.IntegerType()),
        T.StructField("unit_cost", T.DecimalType(12, 2)),
        T.StructField("fixed_cost", T.DecimalType(12, 2)),
        T.StructField("unit_sale", T.DecimalType(12, 2)),
        T.StructField("fixed_sale", T.DecimalType(12, 2)),
    ]
)

D_CUSTOMER = T.StructType(
    [
        T.StructField("customer_tk", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("active", T.IntegerType()),
        T.StructField("created_tk", T.IntegerType()),
        T.StructField("practice_tk", T.LongType()),
        T.StructField("clinic_tk", T.LongType()),
    ]
)

D_PATIENT = T.StructType(
    [
        T.StructField("patient_tk", T.LongType()),
        T.StructField("patient_id", T.LongType()),
    ]
)

D_DATE = T.StructType(
    [
        T.StructField("date_tk", T.IntegerType()),
        T.StructField("date_field", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_desc", T.StringType()),
        T.StructField("month_short_desc", T.StringType()),
    ]
)

D_PRACTICE = T.StructType(
    [
        T.StructField("practice_tk", T.LongType()),
        T.StructField("practice_name", T.StringType()),
    ]
)

D_CLINIC = T.StructType(
    [
        T.StructField("clinic_tk", T.LongType()),
        T.StructField("clinic_name", T.StringType()),
        T.StructField("practice_tk", T.LongType()),
    ]
)

D_PRODUCT = T.StructType(
    [
        T.StructField("product_tk", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]
)

D_USER = T.StructType(
    [
        T.StructField("user_tk", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("clinician", T.IntegerType()),
    ]
)

CLINIC_CLOSURES = T.StructType(
    [
        T.StructField("clinic_tk", T.LongType()),
        T.StructField("closed_tk", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Ledger journal lines. Ledgers share most columns but not their order; some
# carry extra columns (reference, tracking_name), so only these are required.
JOURNAL_LINES = T.StructType(
    [
        T.StructField("journal_line_id", T.StringType()),
        T.StructField("journal_id", T.StringType()),
        T.StructField("journal_number", T.LongType()),
        T.StructField("journal_date", T.TimestampNTZType()),
        T.StructField("created_date_utc", T.TimestampNTZType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("tax_amount", T.DecimalType(18, 2)),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("tax_type", T.StringType()),
    ]
)

WAREHOUSE = {
    "f_sales": F_SALES,
    "d_customer": D_CUSTOMER,
    "d_patient": D_PATIENT,
    "d_date": D_DATE,
    "d_practice": D_PRACTICE,
    "d_clinic": D_CLINIC,
    "d_product": D_PRODUCT,
    "d_user": D_USER,
    "clinic_closures": CLINIC_CLOSURES,
}
