"""The two training jobs: their tables, labels and booster settings."""

from __future__ import annotations

from dataclasses import dataclass

from canopy.operators.boosting import BoostParams


@dataclass(frozen=True)
class JobSpec:
    """Everything that differs between the two jobs."""

    name: str                   # deny-list job code
    table: str                  # training table
    label: str                  # output label column
    label_source: str           # source column of the label
    label_kind: str             # "text" or "flag"
    max_categories: int         # slot recoding cap
    keep_fractions: dict        # label value -> share kept on the training side
    boost: BoostParams
    fit_share: float | None     # share of training rows fitted on; rest watched
    key: str = "mbl_no"
    category_source: str = "term_brand"
    category: str = "brand"
    index_col: str = "brand_index"
    train_share: float = 0.8
    seed: int = 888888


# Depth-capped booster on the text-label table: all class-1 rows and 30% of
# class-0 rows; 70% of slots per tree; watch-set AUC with patience 20.
JOB_A = JobSpec(
    name="A", table="subscriber_snapshot", label="label", label_source="label",
    label_kind="text", max_categories=10, keep_fractions={0: 0.3, 1: 1.0},
    fit_share=0.3,
    boost=BoostParams(rounds=300, learning_rate=0.1, max_depth=10, reg_lambda=1.0,
                      max_leaves=None, feature_share=0.7, row_share=1.0,
                      min_child_hessian=1.0, min_child_rows=0, base_margin="zero",
                      set_splits=False, goss=None, patience=20, seed=49),
)

# Leaf-wise GOSS booster on the flag table: all newflag-0 rows and 2% of
# newflag-1 rows; 31 leaves, depth 9, 50% of slots per tree, 300 trees.
JOB_B = JobSpec(
    name="B", table="subscriber_flags", label="newflag", label_source="flag",
    label_kind="flag", max_categories=100, keep_fractions={0: 1.0, 1: 0.02},
    fit_share=None,
    boost=BoostParams(rounds=300, learning_rate=0.1, max_depth=9, reg_lambda=1.0,
                      max_leaves=31, feature_share=0.5, row_share=1.0,
                      min_child_hessian=0.001, min_child_rows=20, base_margin="log_odds",
                      set_splits=True, min_data_per_group=20, one_against_rest=4, goss=(0.2, 0.1),
                      patience=None, seed=0),
)
