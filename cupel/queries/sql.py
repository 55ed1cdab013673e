"""DuckDB SQL fragments shared by several queries.

They share no code with the Spark expressions, so each implementation can expose bugs in the other.
"""

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_PHONE_PATTERN = r"(\+1)?[0-9]{10}|[0-9]{3}-[0-9]{3}-[0-9]{4}"
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Maps each accepted timestamp regex to the DuckDB strptime formats that parse it.
_TIMESTAMP_FORMATS = {
    r"\d{4}-\d\d-\d\d": "['%Y-%m-%d']",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\dZ?": "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%SZ']",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?": "['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']",
    r"\d\d?/\d\d?/\d{4}": "['%m/%d/%Y']",
    r"\d{4}/\d\d?/\d\d?": "['%Y/%m/%d']",
    r"\d{8}": "['%Y%m%d']",
}


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Return SQL that strips and lowercases text, replacing null with an empty string."""
    return f"coalesce(lower({strip_whitespace(text)}), '')"


def nan_to_null(expr: str) -> str:
    """Return SQL that casts a numeric expression to double, replacing NaN with null."""
    return f"if(isnan({expr}::DOUBLE), NULL, {expr}::DOUBLE)"


def number(text: str) -> str:
    """Return SQL that parses text as a finite decimal number, yielding null on failure."""
    stripped = strip_whitespace(text)
    value = f"try_cast({stripped} AS DOUBLE)"
    is_numeric = (
        rf"regexp_full_match({stripped}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def moment(text: str) -> str:
    """Return SQL that parses text as a timestamp, yielding null on failure."""
    stripped = strip_whitespace(text)
    cases = [
        f"WHEN regexp_full_match({stripped}, '{pattern}') THEN try_strptime({stripped}, {formats})"
        for pattern, formats in _TIMESTAMP_FORMATS.items()
    ]
    return f"CASE {' '.join(cases)} END"


def is_phone(text: str) -> str:
    """Return SQL that checks whether the stripped text is a phone number."""
    return f"regexp_full_match({strip_whitespace(text)}, '{_PHONE_PATTERN}')"


def is_email(text: str) -> str:
    """Return SQL that checks whether the stripped text is an email address."""
    return f"regexp_full_match({strip_whitespace(text)}, '{_EMAIL_PATTERN}')"


def parse_date_prefix(text: str) -> str:
    """Return SQL that parses a leading ISO date from text, yielding null on failure."""
    return rf"try_cast(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def periods(date_expr: str) -> str:
    """Return SQL for a lateral table of the month, quarter and year containing a date."""
    return f"""LATERAL (VALUES
        ('month', strftime({date_expr}, '%Y-%m')),
        ('quarter', year({date_expr}) || 'Q' || quarter({date_expr})),
        ('year', strftime({date_expr}, '%Y'))) AS periods (grain, period)"""


def rank(metric: str, tiebreaker: str, within: str = "") -> str:
    """Return SQL that ranks by a metric rounded to six decimals, descending, then by tiebreaker."""
    partition = f"PARTITION BY {within} " if within else ""
    return f"(row_number() OVER ({partition}ORDER BY round({metric}, 6) DESC, {tiebreaker}))::INT"


CONTACT_VALIDATION_ERRORS = f"""
    CASE WHEN phone <> '' AND NOT {is_phone("phone")} THEN 'Invalid phone format' END,
    CASE WHEN email <> '' AND NOT {is_email("email")} THEN 'Invalid email format' END"""

ORDER_KEY = "order_id, customer_id, store_id, product_id"
HAS_ORDER_KEY = " AND ".join(f"{key} IS NOT NULL" for key in ORDER_KEY.split(", "))

# CTEs that clean order lines with a complete key. `fills` must provide `price` and `quantity`.
CHECKED_ORDERS = f"""
typed AS (
    SELECT keyed.* REPLACE (
        {normalize_text("name")} AS name,
        {normalize_text("category")} AS category,
        {number("amount")} AS amount,
        coalesce({nan_to_null("keyed.price")}, fills.price) AS price,
        coalesce({nan_to_null("keyed.quantity")}, fills.quantity) AS quantity,
        {moment("order_date")} AS order_date,
        'silver' AS layer),
        concat_ws('; ',
            CASE WHEN {nan_to_null("keyed.price")} IS NULL AND fills.price IS NOT NULL
                THEN 'Imputed price' END,
            CASE WHEN keyed.quantity IS NULL AND fills.quantity IS NOT NULL
                THEN 'Imputed quantity' END) AS notes
    FROM keyed, fills),
faulted AS (
    SELECT *, concat_ws('; ',
        CASE WHEN amount < 0 THEN 'Negative amount' END,
        CASE WHEN price < 0 THEN 'Negative price' END, {CONTACT_VALIDATION_ERRORS}) AS faults
    FROM typed),
checked AS (
    SELECT * EXCLUDE (notes, faults), faults = '' AS is_valid_record,
        concat_ws('; ', nullif(notes, ''), nullif(faults, '')) AS error_reason,
        'validated' AS status,
        min(_row_order) OVER (PARTITION BY {ORDER_KEY}, _ingestion_timestamp) AS kept_row_order
    FROM faulted),
silver AS (SELECT * EXCLUDE (kept_row_order) FROM checked WHERE _row_order = kept_row_order)"""

_KEYED_ORDERS = f"keyed AS (SELECT * FROM bronze_orders WHERE {HAS_ORDER_KEY})"

ORDER_MEDIANS = f"""SELECT coalesce(median({nan_to_null("price")}), 0) AS price,
    coalesce(median({nan_to_null("quantity")}), 0) AS quantity"""

SILVER_ORDERS = (
    f"{_KEYED_ORDERS}, fills AS ({ORDER_MEDIANS} FROM keyed), {CHECKED_ORDERS}"
)

UNFILLED_SILVER_ORDERS = f"""{_KEYED_ORDERS},
fills AS (SELECT NULL::DOUBLE AS price, NULL::DOUBLE AS quantity), {CHECKED_ORDERS}"""

FACTS = f"""facts AS (
    SELECT *, coalesce(customer_name, 'UNKNOWN') AS entity_id, sale_date::DATE AS day,
        coalesce({nan_to_null("amount")}, 0) AS value
    FROM silver_receipts)"""

ENTITY_MEASURES = """sum(value) AS total_revenue, count(*) AS transaction_count,
    avg(value) AS average_transaction, min(day) AS first_seen, max(day) AS last_seen,
    avg(is_valid_record::INT) AS quality_score"""

ENTITIES = (
    f"{FACTS}, entities AS (SELECT entity_id, {ENTITY_MEASURES} FROM facts GROUP BY 1)"
)
