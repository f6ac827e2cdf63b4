"""Feature column groups and data types for customer records."""

CATEGORICAL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
)
NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
FEATURE_COLUMNS = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS

# total_charges is stored as a string because billing sends blank and malformed values.
RECORD_TYPES = {
    "customer_id": "bigint",
    "market_id": "bigint",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
    "tenure": "int",
    "monthly_charges": "double",
    "total_charges": "string",
    "churn": "string",
    "notes": "string",
}
