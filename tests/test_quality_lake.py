"""Quality rules and lake reports against DuckDB; identity linking against a
union-find over the same rows."""

import pytest

from tablewise.plans import lake as k, quality as q
from sql_compare import assert_same

CASES = [
    (q.completeness_rate, q.COMPLETENESS_RATE_SQL),
    (q.validate_contacts, q.VALIDATE_CONTACTS_SQL),
    (q.quality_audit, q.QUALITY_AUDIT_SQL),
    (q.flag_duplicates, q.FLAG_DUPLICATES_SQL),
    (q.lineage_compliance, q.LINEAGE_COMPLIANCE_SQL),
    (k.resolve_object_versions, k.RESOLVE_OBJECT_VERSIONS_SQL),
    (k.object_inventory, k.OBJECT_INVENTORY_SQL),
    (k.lifecycle_plan, k.LIFECYCLE_PLAN_SQL),
    (k.lake_storage_by_prefix, k.LAKE_STORAGE_BY_PREFIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data)


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, doc in rows:
        find(cid)
        for key in ((("e", email.strip(" ").lower()) if email is not None else None),
                    (("d", doc) if doc is not None else None)):
            if key is None:
                continue
            if key in owner:
                a, b = find(cid), find(owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
    return {c: find(c) for c in parent}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_crosswalk(spark, request, folder):
    data = request.getfixturevalue(folder)
    from tablewise.sources.tables import read_table
    rows = [(r.customer_id, r.email, r.id_document) for r in
            read_table(spark, data, "shoppers").select("customer_id", "email", "id_document").collect()]
    want = _union_find(rows)
    got = {r.customer_id: (r.canonical_id, r.group_size)
           for r in q.identity_crosswalk(spark, data).collect()}
    assert {c: v[0] for c, v in got.items()} == want
    sizes = {}
    for c, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(v[1] == sizes[want[c]] for c, v in got.items())
    re = q.rekey_orders_to_canonical(spark, data).toPandas()
    known = re.old_customer_id.isin(list(want))
    assert (re[known].customer_id == re[known].old_customer_id.map(want)).all()
    assert (re[~known].customer_id.isna() == re[~known].old_customer_id.isna()).all()


def test_mask_sensitive_hides_identifiers(spark, odd):
    from tablewise.sources.tables import read_table
    raw = read_table(spark, odd, "shoppers").toPandas()
    out = q.mask_sensitive(spark, odd).toPandas()
    secrets = set(raw.email.dropna()) | set(raw.phone.dropna()) | set(raw.id_document.dropna()) \
        | set(raw.card_number.dropna())
    for col in out.columns:
        assert not set(out[col].dropna().astype(str)) & secrets
    assert "name" not in out.columns and out.email_token.notna().sum() == raw.email.notna().sum()
