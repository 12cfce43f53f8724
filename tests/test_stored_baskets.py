from sluicebox.operators.baskets.itemsets import frequent_itemsets, recount
from sluicebox.storage import materialize
from tests.comparing import collect_sorted_rows


def test_materialized_baskets_are_mined_and_recounted_without_caching_items(
    table, monkeypatch
):
    baskets = materialize(
        table(
            "order_id INT, items ARRAY<STRING>",
            enumerate([["a", "b"], ["a", "b"], ["a"], ["c"]]),
        )
    )
    persisted_columns = []
    original_persist = type(baskets).persist
    monkeypatch.setattr(
        type(baskets),
        "persist",
        lambda df: persisted_columns.extend(df.columns) or original_persist(df),
    )
    itemsets = frequent_itemsets(baskets, 0.5)
    assert collect_sorted_rows(itemsets.table) == [
        (["a"], 3),
        (["a", "b"], 2),
        (["b"], 2),
    ]
    recounted = recount(itemsets, baskets.filter("order_id > 0"), "order_id")
    assert (recounted.basket_total, collect_sorted_rows(recounted.table)) == (
        3,
        [(["a"], 2), (["a", "b"], 1), (["b"], 1)],
    )
    assert "items" not in persisted_columns
