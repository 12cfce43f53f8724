"""DuckDB SQL equivalents of the income queries that have exact results."""

_CATEGORIES = ["workclass", "marital_status", "occupation", "sex"]
_NUMBERS = ["age", "education", "workinghours"]

_BOTH = """
    answers AS (
        SELECT 'labelled' AS dataset, * FROM income_train
        UNION ALL BY NAME SELECT 'unlabelled' AS dataset, * FROM income_test
    ),
    filled AS (
        SELECT * REPLACE (
            if(NOT isnan(ability_to_speak_english), ability_to_speak_english, 0) AS ability_to_speak_english,
            coalesce(gave_birth_this_year, if(sex = 'Male', 'No', 'Maybe')) AS gave_birth_this_year
        ) FROM answers
    )"""


def _fitted_encoding_sql(categories: list[str], numeric_columns: list[str]) -> str:
    string_columns = [*categories, "income"]
    category_exprs = [
        f"coalesce(list_sort(list_distinct(list({name}))), []) AS known_{name}"
        for name in string_columns
    ]
    range_exprs = [
        f"min({name})::DOUBLE AS low_{name}, max({name})::DOUBLE AS high_{name}"
        for name in numeric_columns
    ]
    return f"{_BOTH}, fitted AS (SELECT {', '.join(category_exprs + range_exprs)} FROM filled WHERE dataset = 'labelled')"


def _one_hot_categories_sql(name: str) -> str:
    return f"if(len(known_{name}) = 2, known_{name}[2:], known_{name})"


def _code(name: str) -> str:
    return f"(list_position(known_{name}, {name}) - 1)::INT"


def _encoded_features_sql(
    categories: list[str] = _CATEGORIES, numeric_columns: list[str] = _NUMBERS
) -> str:
    feature_exprs = [
        f"[if({_code(name)} IS NULL, NULL, (c = {name})::DOUBLE) FOR c IN {_one_hot_categories_sql(name)}]"
        for name in categories
    ]
    feature_exprs += [
        f"[({name} - low_{name}) / coalesce(nullif(high_{name} - low_{name}, 0), 1)]"
        for name in numeric_columns
    ]
    return f"""{_fitted_encoding_sql(categories, numeric_columns)},
    encoded AS (
        SELECT dataset, record_id, {" || ".join(feature_exprs)} AS features, {_code("income")} AS label FROM filled, fitted
    )"""


_SPLIT = f"""
    marked AS (
        SELECT record_id, income, ('0x' || md5(record_id || ':1')[1:8])::BIGINT % 3 = 0 AS is_test FROM income_train
        WHERE income IN ('high', 'low') AND {" AND ".join(f"{name} IS NOT NULL" for name in _CATEGORIES + _NUMBERS)}
    )"""

_STUDY = f"""{_encoded_features_sql()}, {_SPLIT},
    study AS (SELECT marked.*, features FROM marked JOIN encoded USING (record_id) WHERE dataset = 'labelled')"""

_BAYES = f"""{_STUDY},
    cells AS (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS feature FROM study),
    smoothing AS (
        SELECT nullif(1e-9 * max(spread), 0) AS raise, max(n) AS total
        FROM (SELECT var_pop(x) AS spread, count(*) AS n FROM cells WHERE NOT is_test GROUP BY feature)
    ),
    moments AS (
        SELECT income AS class, feature, count(*) / total AS prior, avg(x) AS mean, var_pop(x) + raise AS spread
        FROM cells, smoothing WHERE NOT is_test GROUP BY income, feature, raise, total
    ),
    scores AS (
        SELECT record_id, class, ln(prior) - sum(ln(2 * pi() * spread) / 2 + (x - mean) ** 2 / (2 * spread)) AS score
        FROM cells JOIN moments USING (feature) GROUP BY record_id, class, prior
    ),
    predictions AS (
        SELECT record_id, is_test, income,
               first(class ORDER BY score DESC, class) FILTER (score IS NOT NULL) AS predicted,
               max(score) FILTER (class = 'high') AS score_high, max(score) FILTER (class = 'low') AS score_low
        FROM marked LEFT JOIN scores USING (record_id) GROUP BY record_id, is_test, income
    )"""

ALL_INCOME_RECORDS = f"WITH {_BOTH} SELECT * FROM answers"

INCOME_FEATURES_JOB = f"WITH {_encoded_features_sql()} SELECT * FROM encoded"

INCOME_FEATURES_FILLED = f"""
WITH {_encoded_features_sql([*_CATEGORIES, "gave_birth_this_year"], [*_NUMBERS, "ability_to_speak_english"])}
SELECT * FROM encoded"""

INCOME_NULL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, column_name, row_count, row_count - present AS missing_count,
       missing_count / nullif(row_count, 0) AS missing_share
FROM (
    UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE ability_to_speak_english)),
               count(*) FILTER (NOT isnan(ability_to_speak_english)) AS ability_to_speak_english
        FROM {table}
    ) ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE present)"""
    for dataset, table in (("labelled", "income_train"), ("unlabelled", "income_test"))
)

INCOME_FILL_MISSING = f"""
WITH {_BOTH}
SELECT dataset, record_id, filled.ability_to_speak_english AS english_filled,
       coalesce(answers.gave_birth_this_year, 'No') AS birth_by_constant, filled.gave_birth_this_year AS birth_by_rule
FROM answers JOIN filled USING (dataset, record_id)"""

_SPEC_PARTS = [
    (
        f"SELECT {position} AS place, '{name}' AS source_column, unnest({_one_hot_categories_sql(name)}) AS category FROM fitted"
        if name in _CATEGORIES
        else f"SELECT {position} AS place, '{name}' AS source_column, low_{name} AS low, high_{name} AS high FROM fitted"
    )
    for position, name in enumerate(_CATEGORIES + _NUMBERS)
]

INCOME_FEATURE_SPEC = f"""
WITH {_fitted_encoding_sql(_CATEGORIES, _NUMBERS)}
SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS feature_index,
       regexp_replace(lower(concat_ws('_', source_column, category)), '[ ,]+', '_', 'g') AS feature_name,
       source_column, category, low AS min_value, high AS max_value
FROM ({" UNION ALL BY NAME ".join(_SPEC_PARTS)})"""

INCOME_ORDINAL_CODES = f"""
WITH {_fitted_encoding_sql(_CATEGORIES, [])}
SELECT dataset, record_id, {", ".join(f"{_code(name)} AS {name}_code" for name in _CATEGORIES)}, {", ".join(_NUMBERS)}
FROM answers, fitted"""

_CHECKS = {
    name: f"{_code(name)} IS NULL THEN 'unseen_category'" for name in _CATEGORIES
} | {
    name: f"{name} NOT BETWEEN low_{name} AND high_{name} THEN 'out_of_range'"
    for name in _NUMBERS
}
_FINDINGS = [
    f"""SELECT record_id, '{name}' AS column_name, CASE WHEN {name} IS NULL THEN 'missing' WHEN {check} END AS problem,
               {name}::VARCHAR AS found_value FROM income_test, fitted"""
    for name, check in _CHECKS.items()
]

INCOME_INPUT_CHECK = f"""
WITH {_fitted_encoding_sql(_CATEGORIES, _NUMBERS)}
SELECT *, problem <> 'out_of_range' AS blocking FROM ({" UNION ALL ".join(_FINDINGS)}) WHERE problem IS NOT NULL"""

INCOME_HOLDOUT_SPLIT = f"WITH {_SPLIT} SELECT * FROM marked"

INCOME_KNN = f"""
WITH {_STUDY},
    nearest AS (
        SELECT own.record_id, min({{'distance': round(list_distance(own.features, other.features) ** 2, 9),
                                   'id': other.record_id, 'income': other.income}}, 5) AS found
        FROM study own, study other WHERE NOT other.is_test GROUP BY ALL
    ),
    votes AS (SELECT *, len([n FOR n IN found IF n.income = 'high']) AS highs FROM nearest)
SELECT record_id, is_test, income,
       CASE 2 * highs >= len(found) WHEN true THEN 'high' WHEN false THEN 'low' END AS predicted,
       coalesce(highs, 0)::INT AS high_votes, coalesce([n.id FOR n IN found], []) AS neighbour_ids
FROM marked LEFT JOIN votes USING (record_id)"""

INCOME_GAUSSIAN_NB = f"WITH {_BAYES} SELECT * FROM predictions"

INCOME_CLASSIFIER_METRICS = f"""
WITH {_BAYES}
SELECT is_test,
       count(*) FILTER (predicted = 'low' AND income = 'low') AS true_low,
       count(*) FILTER (predicted = 'low' AND income = 'high') AS false_low,
       count(*) FILTER (predicted = 'high' AND income = 'high') AS true_high,
       count(*) FILTER (predicted = 'high' AND income = 'low') AS false_high,
       (true_low + true_high) / count(*) AS accuracy,
       coalesce(true_low / nullif(true_low + false_low, 0), 0) AS precision_low,
       coalesce(true_low / nullif(true_low + false_high, 0), 0) AS recall_low,
       (true_low / nullif(true_low + false_high, 0) + true_high / nullif(true_high + false_low, 0)) / 2 AS auc
FROM predictions WHERE predicted IS NOT NULL GROUP BY is_test"""

INCOME_SAVED_MODEL_SCORING = f"""
WITH {_BAYES},
    asked AS (
        SELECT record_id, unnest(features) AS x, generate_subscripts(features, 1) AS feature FROM encoded
        WHERE dataset = 'unlabelled' AND list_count(features) = len(features)
    ),
    asked_scores AS (
        SELECT record_id, class, ln(prior) - sum(ln(2 * pi() * spread) / 2 + (x - mean) ** 2 / (2 * spread)) AS score
        FROM asked JOIN moments USING (feature) GROUP BY record_id, class, prior
    )
SELECT record_id, first(class ORDER BY score DESC, class) FILTER (score IS NOT NULL) AS income
FROM income_test LEFT JOIN asked_scores USING (record_id) GROUP BY record_id"""
