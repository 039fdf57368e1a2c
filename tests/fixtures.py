"""A small property store with hand-traced repair results.

The rows are made up for the tests: a class, a string and values stored twice, and contexts,
links, apps and entries that point at the copies.
"""

from __future__ import annotations

SCHEMAS = {
    "prop_class": "id bigint, java_class_name string, java_class_name_short string, java_class_name_crc bigint",
    "prop_string_value": "id bigint, string_value string, string_end_lower string, string_crc bigint",
    "prop_value": "id bigint, actual_type_id bigint, persisted_type int, long_value bigint",
    "prop_unique_ctx": "id bigint, version int, value1_prop_id bigint, value2_prop_id bigint, "
    "value3_prop_id bigint, prop1_id bigint",
    "prop_link": "id bigint, key_prop_id bigint, value_prop_id bigint",
    "audit_app": "id bigint, version int, app_name_id bigint, audit_model_id bigint, disabled_paths_id bigint",
    "audit_entry": "id bigint, audit_app_id bigint, audit_user_id bigint",
}


def small_store_rows() -> dict[str, list[tuple]]:
    """Class 31 copies class 4 and string 40 copies string 12; value 20n copies value 10n."""
    return {
        "prop_class": [
            (4, "java.lang.String", "java.lang.string", 5001),
            (6, "java.util.Date", "java.util.date", 5002),
            (31, "java.lang.String", "java.lang.String", 5001),
        ],
        "prop_string_value": [
            (12, "Blue Folder", "blue folder", 7001),
            (40, "Blue Folder", "Blue Folder", 7001),
            (41, "Draft", "Draft", 7002),
            *[(i, f"text {i}", f"text {i}", i) for i in (13, 14, 15, 16)],
        ],
        "prop_value": [
            (101, 4, 3, 12), (102, 4, 3, 13), (103, 4, 3, 14), (104, 4, 3, 15), (105, 4, 3, 16),
            (106, 6, 1, 40),  # a date that happens to equal the copied string's id
            (201, 31, 3, 40), (202, 31, 3, 13), (203, 31, 3, 14), (204, 31, 3, 15),
            (205, 31, 3, 41),  # a text first written under the copied class
        ],
        "prop_unique_ctx": [
            (501, 0, 101, 102, 103, 900),
            (502, 0, 201, 202, 203, 901),  # copies 501
            (503, 0, 201, 204, 203, 902),
            (504, 0, 201, 205, 203, 903),
            (505, 0, 201, 202, 204, None),
        ],
        "prop_link": [(1, 201, 202), (2, 105, 205), (3, 106, 204)],
        "audit_app": [(61, 0, 103, 1, 801), (62, 0, 104, 2, 802), (71, 0, 203, 1, 803), (72, 0, 204, 2, 804)],
        "audit_entry": [(1, 61, 102), (2, 71, 202), (3, 72, 205), (4, 72, None)],
    }


def frames(spark, rows: dict[str, list[tuple]]):
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
