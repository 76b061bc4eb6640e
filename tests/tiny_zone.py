"""A tiny landing zone, made up for the tests.

Its rows cover what real deliveries get wrong: a bad header, a feed without a contract, a
malformed path, blank lines, CRLF endings, a byte-order mark, short and long records,
quoted cells, repeated rows, a header-only file, an empty file and a re-delivery of a path.
"""

from __future__ import annotations

import json
import os
from datetime import datetime


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


WIDGETS_CONTRACT = {
    "feed_name": "widgets",
    "datetime_py_format": "%Y-%m-%d %H:%M:%S",
    "datetime_spark_format": "yyyy-MM-dd HH:mm:ss",
    "schema": [
        {"name": "widget id", "position": 0, "type": "int", "is_nullable": 0},
        {"name": "label", "position": 1, "type": "str", "is_nullable": 1},
        {"name": "price", "position": 2, "type": "double", "is_nullable": 1},
        {"name": "made_at", "position": 3, "type": "datetime", "is_nullable": 1},
    ],
}

HEADER = "widget id,label,price,made_at"

W1 = "src/widgets/2024/01/02/widgets_20240102.csv"
W2 = "src/widgets/2024/01/03/widgets_20240103.csv"
W3 = "src/widgets/2024/01/04/widgets_20240104.csv"
W4 = "src/widgets/2024/01/05/widgets_20240105.csv"
GADGETS = "src/gadgets/2024/01/02/gadgets.csv"
BAD_PATH = "widgets.csv"

# upload_id, file_path, landed_at, lines
UPLOADS = [
    (1, W1, datetime(2024, 1, 3, 1), [
        "﻿" + HEADER + "\r",
        "1,alpha,1.5,2024-01-02 10:00:00\r",
        "2,\"beta, the second\",2.0,2024-01-02 11:00:00",
        "",
        "x3,gamma,3.0,2024-01-02 12:00:00",
        ",delta,4.0,2024-01-02 13:00:00",
        "5,eps,notanumber,2024-13-02 99:00:00",
        "6,zeta",
        "7,eta,7.0,2024-01-02 14:00:00,extra",
        "1,alpha,1.5,2024-01-02 10:00:00\r",
        "   ",
    ]),
    (2, W2, datetime(2024, 1, 4, 1), ["widget_id,label,price,made_at", "1,a,1.0,"]),
    (3, GADGETS, datetime(2024, 1, 3, 2), ["a,b", "1,2"]),
    (4, BAD_PATH, datetime(2024, 1, 3, 3), [HEADER, "1,a,1.0,"]),
    (5, W1, datetime(2024, 1, 5, 1), [HEADER, "1,alpha,1.5,2024-01-02 10:00:00",
                                      "2,beta,2.0,"]),
    (6, W3, datetime(2024, 1, 5, 2), [HEADER]),
    (7, W4, datetime(2024, 1, 6, 2), []),
]


def zone_rows():
    docs = [("schemas/widgets.schema.json", json.dumps(WIDGETS_CONTRACT),
             datetime(2024, 1, 1)),
            ("schemas/broken.schema.json", "{not json", datetime(2024, 1, 1)),
            ("README.md", "not a contract", datetime(2024, 1, 1))]
    uploads = [(u, p, t) for u, p, t, _ in UPLOADS]
    lines = [(u, i + 1, line) for u, _, _, ls in UPLOADS for i, line in enumerate(ls)]
    requests = [
        (10, datetime(2024, 1, 3, 5), W1, "svc"),
        (10, datetime(2024, 1, 3, 5), W1, "svc"),
        (11, datetime(2024, 1, 5, 5), W1, "svc"),
        (12, datetime(2024, 1, 2, 0), W2, None),
        (13, datetime(2024, 1, 9, 0), "/mnt/raw/" + W1, "user-1"),
        (14, datetime(2024, 1, 9, 0), W3, "user-1"),
    ]
    return docs, uploads, lines, requests
