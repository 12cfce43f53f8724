"""Explicit schemas for the input tables. Schema inference is never used."""

_INCOME_BASE_SCHEMA = (
    "record_id BIGINT, age INT, workclass STRING, education INT, marital_status STRING, occupation STRING, "
    "workinghours INT, sex STRING, ability_to_speak_english DOUBLE, gave_birth_this_year STRING"
)

SCHEMAS = {
    "shop_orders": (
        "order_id BIGINT, user_id BIGINT, order_number INT, order_dow INT, order_hour_of_day INT, "
        "days_since_prior_order DOUBLE"
    ),
    "order_products": "order_id BIGINT, product_id BIGINT, add_to_cart_order INT, reordered INT",
    "products": "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT",
    "aisles": "aisle_id BIGINT, aisle STRING",
    "departments": "department_id BIGINT, department STRING",
    "movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "target_users": "user_id BIGINT",
    "articles": "doc_id STRING, text STRING",
    "word_lists": "word STRING, kind STRING, pos STRING, replacement STRING",
    "tagged_sentences": "sentence_id BIGINT, tokens ARRAY<STRUCT<token: STRING, tag: STRING>>",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "income_train": f"{_INCOME_BASE_SCHEMA}, income STRING",
    "income_test": _INCOME_BASE_SCHEMA,
}
