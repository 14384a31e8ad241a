"""DuckDB SQL reference query for `training.training_set`."""

from ionloom.plans.common_sql import cleaned
from ionloom.plans.fragments_sql import DISTINCT_FRAGMENTS
from ionloom.schemas import FRAGMENT_MEASUREMENTS

TRAINING_SET = f"""
SELECT run_id AS file_id, feature_id, transition_id, {cleaned("x", FRAGMENT_MEASUREMENTS)}, precursor_id,
    exp_rt AS rt_apex, left_width AS rt_start, right_width AS rt_end, charge, precursor_mz AS mz, decoy
FROM ({DISTINCT_FRAGMENTS}) x JOIN features USING (run_id, feature_id) JOIN precursors USING (precursor_id)"""
