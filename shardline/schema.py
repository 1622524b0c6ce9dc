"""Column roles of the example table and the default settings of the recommender.

The values below must match the recommender's model configuration: the 13
numeric feature names, the 6 categorical feature names with their embedding
widths, the item-set column with its width, and the label and index columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Numeric features, in the declared input order.
NUMERICS = (
    "start_count_vector_minmax",
    "capture_count_vector_minmax",
    "capture_rate_vector_minmax",
    "mean_amount_requested_vector_minmax",
    "max_amount_requested_vector_minmax",
    "mean_downpayment_amount_vector_minmax",
    "mean_loan_amount_vector_minmax",
    "mean_term_vector_minmax",
    "mean_annual_income_vector_minmax",
    "mean_fico_vector_minmax",
    "user_age_days_vector_minmax",
    "account_age_days_vector_minmax",
    "time_since_last_app_days_vector_minmax",
)

# Categorical features in declared order, with their embedding widths.
CATEGORICALS = (
    "merchant_industry_last_idx",
    "product_type_last_idx",
    "email_domain_last_idx",
    "email_domain_suffix_last_idx",
    "billing_address_city_last_idx",
    "billing_address_region_last_idx",
)
CATEGORICAL_WIDTHS = (50, 10, 50, 10, 128, 128)

INDEX = "idx"
ITEM_SET = "merchant_set"
ITEM_SET_WIDTH = 256
LABEL = "label"
NUMERIC_ARRAY = "numeric_features"


@dataclass(frozen=True)
class Roles:
    """Which column plays which part in the example table."""

    index: str = INDEX
    numerics: tuple[str, ...] = NUMERICS
    categoricals: tuple[str, ...] = CATEGORICALS
    categorical_widths: tuple[int, ...] = CATEGORICAL_WIDTHS
    item_sets: tuple[str, ...] = (ITEM_SET,)
    item_set_widths: tuple[int, ...] = (ITEM_SET_WIDTH,)
    label: str = LABEL

    @property
    def item_set(self) -> str:
        return self.item_sets[0]

    @property
    def columns(self) -> list[str]:
        """Role columns in role order: index, numerics, categoricals, item sets, label."""
        return [self.index, *self.numerics, *self.categoricals, *self.item_sets, self.label]

    @property
    def input_width(self) -> int:
        return sum(self.categorical_widths) + sum(self.item_set_widths) + len(self.numerics)


@dataclass(frozen=True)
class Settings:
    """Preparation and training settings; callers override any of them."""

    split_names: tuple[str, ...] = ("train", "validation", "test")
    split_weights: tuple[float, ...] = (0.70, 0.15, 0.15)
    split_seed: int = 23
    epochs: int = 3
    train_shards: int = 6
    validation_shards: int = 2
    test_shards: int = 2
    shuffle_range: int = 500000
    batch_size: int = 4
    readers: int = 4
    set_truncate: int = 5
    set_length: int = 10
    hidden_size: int = 128
    dropout: float = 0.5
    learning_rate: float = 0.001
    train_seed: int = 23
    summary_steps: int = 100
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if self.set_truncate > self.set_length:
            raise ValueError("set_truncate must not exceed set_length")
        if len(self.split_names) != len(self.split_weights):
            raise ValueError("one weight per split name is required")


DEFAULT_ROLES = Roles()
DEFAULT_SETTINGS = Settings()
