"""The validation split writes every incoming row to exactly one of its two datasets."""

import os
import tempfile

from pitwall.plans import quality
from pitwall.sources import read_processed, read_source_table


def test_valid_and_quarantined_rows_add_up_to_the_input(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="pitwall-validate-")
    status = quality.validate_and_quarantine_results(spark, odd_dir, out_root=root,
                                                     as_of="2024-01-01T00:00:00")
    incoming = read_source_table(spark, odd_dir, "results").count()
    valid = read_processed(spark, f"{root}/processed", "results")
    rejected = spark.read.parquet(f"{root}/quarantine/results")
    assert status.count() == incoming
    assert valid.count() + rejected.count() == incoming
    assert valid.count() == status.where("status = 'valid'").count()
    assert valid.select("result_id").distinct().count() == valid.count()
    assert rejected.where("reason IS NULL").count() == 0
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= set(quality.REJECT_REASONS)
    assert any(d.startswith("race_id=") for d in os.listdir(f"{root}/processed/results"))
