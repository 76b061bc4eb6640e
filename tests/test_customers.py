"""People merged from customer records; all names and addresses are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime

from feedwarden.operators.groups import linked_groups
from feedwarden.plans.customers import merge_customers

COLUMNS = {"customer_id": "int", "full_name": "str", "email": "str", "country": "str", "signup_at": "datetime",
           "credit_limit": "double"}


def by_search(links: list[tuple]) -> dict:
    group = {m: {m} for m, _ in links}
    for a, t in links:
        for b, u in links:
            if t is not None and t == u and group[a] is not group[b]:
                both = group[a] | group[b]
                group |= dict.fromkeys(both, both)
    return {m: min(g) for m, g in group.items()}


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(3)
    # A long chain with its numbers shuffled, one tie that many share, and random links.
    chain = rng.sample(range(1000, 1040), 40)
    links = [(m, f"c{i + k}") for i, m in enumerate(chain) for k in (0, 1)]
    links += [(m, "many") for m in range(2000, 2060)] + [(2100, None), (2101, None), (2101, None)]
    links += [(rng.randrange(100), f"r{rng.randrange(90)}") for _ in range(110)]
    got = linked_groups(spark.createDataFrame(links, "member int, tie string")).collect()
    assert len(got) == len({m for m, _ in links})
    assert {r["member"]: r["first_member"] for r in got} == by_search(links)


def test_people_are_merged_over_deliveries(spark, zone, tmp_path):
    contract = {"feed_name": "customers", "datetime_py_format": "%Y-%m-%d %H:%M:%S",
                "datetime_spark_format": "yyyy-MM-dd HH:mm:ss",
                "schema": [{"name": n, "position": i, "type": t, "is_nullable": int(i > 0)}
                           for i, (n, t) in enumerate(COLUMNS.items())]}
    files = [["5,Ann,ann@x.invalid,DE,2024-01-05 00:00:00,10", "7,Bob,  ,FR,,", "7,Bob,  ,FR,,", "8,Cy,,FR,,"],
             ["3,Ann B, ANN@x.invalid ,,2024-01-03 00:00:00,", "3,Ann C,c@x.invalid,AT,,", "x,bad,c@x.invalid,,,"]]
    tables = {
        "contract_docs": ([("schemas/customers.schema.json", json.dumps(contract))], "doc_path string, body string"),
        "uploads": ([(i, f"s/customers/2024/01/01/{i}.csv", datetime(2024, 1, 2 + i)) for i in range(2)],
                    "upload_id bigint, file_path string, landed_at timestamp"),
        "upload_lines": ([(i, n, line) for i, lines in enumerate(files) for n, line in enumerate([",".join(COLUMNS), *lines], 1)],
                         "upload_id bigint, line_no bigint, line string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    zone.run_requests.write.parquet(f"{tmp_path}/run_requests.parquet")
    assert sorted(map(tuple, merge_customers(spark, str(tmp_path)).collect())) == [
        (3, 3, 2, 2, "Ann C", "c@x.invalid", "AT", None, datetime(2024, 1, 3)),
        (7, 2, 1, 0, "Bob", "  ", "FR", None, None), (8, 1, 1, 0, "Cy", None, "FR", None, None)]
