"""Column expressions shared by the jobs. All are built-in Spark functions."""

from roadlake.functions.codes import (
    TWO_WHEELER_CATEGORIES,
    department_code,
    int_code,
    is_two_wheeler,
    decimal_coordinate,
    hour_of_day,
)
from roadlake.functions.prices import (
    PRICE_PATTERN,
    department_from_postcode,
    parse_price,
    parse_update_time,
    round_price,
)
from roadlake.functions.text import normalize_text, keyword_match, city_key
from roadlake.functions.encoding import epoch_seconds, from_epoch_seconds, json_encode, snapshot_label
