"""Declared schemas of the analysis tables and a typed reader.

Reading with a declared schema (never inference) keeps types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "book_catalog": (
        "book_id BIGINT, isbn STRING, title STRING, publisher STRING, "
        "publication_year INT, genre STRING, price DECIMAL(10,2), stock_qty INT, "
        "tags ARRAY<STRING>"
    ),
    "authors": "author_id BIGINT, name STRING, birth_year INT",
    "book_authors": "isbn STRING, author_id BIGINT",
    "shoppers": (
        "customer_id BIGINT, customer_code STRING, source_system STRING, name STRING, "
        "email STRING, phone STRING, id_document STRING, birth_date DATE, "
        "address STRUCT<street: STRING, city: STRING, postal_code: STRING, country: STRING>, "
        "loyalty_tier STRING, registration_date DATE, verified_at DATE, "
        "card_number STRING, active BOOLEAN, updated_at TIMESTAMP"
    ),
    "tier_changes": (
        "change_id BIGINT, customer_id BIGINT, loyalty_tier STRING, changed_on DATE, "
        "recorded_at TIMESTAMP"
    ),
    "book_orders": (
        "order_id BIGINT, customer_id BIGINT, ordered_at TIMESTAMP, status STRING, "
        "total_amount DECIMAL(10,2), items ARRAY<STRUCT<book_id: BIGINT, quantity: INT>>, "
        "ingested_at TIMESTAMP"
    ),
    "order_lines": (
        "line_id BIGINT, order_id BIGINT, line_no INT, isbn STRING, quantity INT, "
        "price_at_order DECIMAL(10,2)"
    ),
    "user_feed": (
        "seq BIGINT, batch_id BIGINT, fetched_at TIMESTAMP, email STRING, gender STRING, "
        "name STRUCT<title: STRING, first: STRING, last: STRING>, nat STRING, "
        "dob STRUCT<date: STRING, age: INT>"
    ),
    "movies": (
        "movie_id BIGINT, name STRING, rating STRING, genre STRING, year INT, "
        "score DOUBLE, votes DOUBLE, director STRING, star STRING, country STRING, "
        "company STRING, budget DOUBLE, gross DOUBLE, runtime DOUBLE"
    ),
    "subscribers": (
        "customerID STRING, gender STRING, SeniorCitizen BIGINT, Partner STRING, "
        "tenure BIGINT, InternetService STRING, Contract STRING, PaperlessBilling STRING, "
        "PaymentMethod STRING, MonthlyCharges DOUBLE, TotalCharges STRING, Churn STRING"
    ),
    "site_visits": (
        "visitor_id BIGINT, `group` STRING, converted BIGINT, time_on_site DOUBLE, "
        "pages_viewed BIGINT, visited_at TIMESTAMP"
    ),
    "lake_objects": (
        "version_id BIGINT, key STRING, size BIGINT, last_modified TIMESTAMP, "
        "is_delete_marker BOOLEAN, storage_class STRING, metadata MAP<STRING, STRING>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
