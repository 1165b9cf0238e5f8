"""Text deliveries read with the splittable reader keep exact line numbers."""

from __future__ import annotations

import os
import tempfile

from clicklens.sources.text_log import parse_click_lines, read_text_deliveries


def test_line_numbers_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="clicklens-text-")
    # Made-up delivery lines for the test, with blank lines and tabs.
    lines = ["instance_id user_id context_timestamp is_trade"]
    for i in range(3000):
        lines.append("" if i % 97 == 0 else f"{i}\t{i % 7}  {1743955200 + i} {i % 2}")
    with open(os.path.join(folder, "delivery_a.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "delivery_b.txt"), "w") as f:
        f.write("\n".join(lines[:50]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_deliveries(spark, folder)
        got = sorted((r.file_name, r.line_no, r.line) for r in df.collect())
        splits = spark.read.text(folder).select("_metadata.file_path", "_metadata.file_block_start").distinct()
        n_splits = splits.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert n_splits > 3
    want = sorted([("delivery_a.txt", i + 1, x) for i, x in enumerate(lines)]
                  + [("delivery_b.txt", i + 1, x) for i, x in enumerate(lines[:50])])
    assert got == want
    parsed = parse_click_lines(df)
    assert parsed.count() == (3000 - len(range(0, 3000, 97))) + (49 - 1)
