"""Long chains of linked accounts and references without a value."""

from pyspark.sql import functions as F

from stockflow.plans import changes, clients
from stockflow.schema import spec


def _rows(spark, name, rows):
    """A table with the given values, typed as declared; other columns are NULL."""
    declared = spec(name).struct
    return spark.createDataFrame([tuple(r.get(f.name) for f in declared.fields) for r in rows],
                                 declared.__class__([f.__class__(f.name, f.dataType, True) for f in declared.fields]))


def test_a_chain_of_300_accounts_is_one_group(spark):
    # Invented accounts: each shares its e-mail with the one before and its phone with the next.
    accounts = [{"id": k + 1, "email": f"m{(k + 1) // 2}@x.example\t", "phone": f" p{k // 2}"} for k in range(300)]
    found = clients.link_duplicate_clients({"client_accounts": _rows(spark, "client_accounts", accounts)})
    assert found.agg(F.count("*"), F.min("group_id"), F.max("group_id"), F.min("group_size")).first()[:] == (300, 1, 1, 300)


def test_purge_keeps_null_references_and_column_order(spark):
    products = _rows(spark, "products", [{"id": 1}])
    variants = _rows(spark, "product_configurations", [
        {"id": 1, "product_id": 1}, {"id": 2, "product_id": 9}, {"id": 3, "product_id": None}])
    t = {"products": products, "product_configurations": variants}
    left = changes.purge_orphans(t, ["products", "product_configurations"])["product_configurations"]
    assert left.columns == variants.columns
    assert sorted(r.id for r in left.collect()) == [1, 3]
