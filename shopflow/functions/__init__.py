"""Column expressions shared by the operators."""

from shopflow.functions.json import (
    allow_repeated_keys,
    is_json_object, json_text_field, parse_object, stamp_object, after_image_value,
    image_to_json,
)
from shopflow.functions.time import (
    local_date_hour, day_bounds_ms, text_date, text_hour, has_date_and_hour,
)
from shopflow.functions.text import mask_phone, contains_all_tokens
