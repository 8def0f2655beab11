"""Dataset names, measurement labels and explicit schemas. The library never infers a schema."""

MEASUREMENT_LOG = "measurement_log"
REGISTRY_LOG = "registry_log"
BALANCE_LOG = "balance_log"
LOGS = (MEASUREMENT_LOG, REGISTRY_LOG, BALANCE_LOG)
MEASUREMENT_HISTORY = "measurement_history"
READING_REVIEWS = "reading_reviews"
BROKER_RECORDS = "broker_records"

# Topic names in a broker dump.
LOG_TOPICS = {
    MEASUREMENT_LOG: "measurements",
    REGISTRY_LOG: "registry",
    BALANCE_LOG: "balances",
}
ENRICHED_TOPIC = "enriched"

# Measurement labels sent by stations. Matching is exact and case-sensitive: "Ph" is not "pH".
FLOW = "Q"
PH = "pH"
WATER_LEVEL = "H1"
QUANTITIES = {
    FLOW: "flow",
    PH: "ph",
    "Ph": "ph_alt",
    "Tu": "turbidity",
    WATER_LEVEL: "water_level",
    "Hr": "humidity",
    "Ta": "air_temperature",
    "T": "water_temperature",
}

# A pH value must be strictly above this to count as high.
PH_LIMIT = 7.0

# Top-level fields used from each JSON message type, in serialization order.
MEASUREMENT_FIELDS = ("date_measuring", "type_measuring", "measuring")
REGISTRY_FIELDS = ("code", "latitude", "longitude")
BALANCE_FIELDS = ("code", "count", "measuring", "date_measuring")
ENRICHED_FIELDS = (*BALANCE_FIELDS, "location")
LOCATION_FIELDS = ("lat", "lon")

# Inputs.
LOG_SCHEMA = (
    "log_offset bigint, record_key string, payload string, received_at timestamp"
)
HISTORY_SCHEMA = (
    "reading_id bigint, code string, date_measuring timestamp, type_measuring string, "
    "measuring double"
)
REVIEW_SCHEMA = (
    "review_id bigint, reading_id bigint, faulty boolean, reviewed_at timestamp"
)
BROKER_RECORD_SCHEMA = (
    "record_id bigint, topic string, partition_id int, partition_offset bigint, "
    "record_key string, payload string, received_at timestamp"
)

# Outputs.
MESSAGE_SCHEMA = "record_key string, payload string"
RECORD_SCHEMA = f"log_offset bigint, {MESSAGE_SCHEMA}"
QUARANTINE_SCHEMA = f"source_log string, {RECORD_SCHEMA}, reason string"
BALANCE_SCHEMA = "code string, count int, measuring int, date_measuring string"
REGISTRY_SCHEMA = "code string, latitude string, longitude string, log_offset bigint"
ENRICHED_SCHEMA = f"{BALANCE_SCHEMA}, location struct<lat: string, lon: string>"
ENRICHED_UPDATE_SCHEMA = (
    f"side string, {RECORD_SCHEMA}, flow_records bigint, registry_offset bigint"
)
