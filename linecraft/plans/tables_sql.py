"""DuckDB SQL stating what the relational-table queries return."""

EVENT_COUNTS_SQL = "SELECT user_id, event_type, count(*) AS n FROM events GROUP BY ALL"
DISTINCT_EVENT_DAYS_SQL = (
    "SELECT DISTINCT CAST(ts AS DATE) AS event_day, user_id, event_type FROM events")
NUMBER_ORDERS_BY_CUSTOMER_SQL = (
    "SELECT row_number() OVER (ORDER BY o_custkey NULLS FIRST, o_orderkey) AS pos, "
    "o_custkey, o_orderkey FROM orders")
UNION_CUSTOMER_KEYS_SQL = (
    "SELECT o_custkey AS value FROM orders UNION ALL SELECT c_custkey FROM customer")
PARSE_CUSTOMER_NUMBERS_SQL = (
    "SELECT c_custkey, TRY_CAST(nullif(regexp_extract(c_name, '[0-9]+'), '') AS BIGINT) "
    "AS value FROM customer")
SORT_RANK_PARTKEYS_SQL = (
    "SELECT row_number() OVER (ORDER BY l_partkey) AS pos, l_partkey AS value FROM lineitem "
    "WHERE l_partkey IS NOT NULL")
