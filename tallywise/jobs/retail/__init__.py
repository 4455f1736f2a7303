"""Online retail jobs: invoice ingestion, RFM segmentation and customer lifetime value."""

from tallywise.jobs.retail.ledger import rfm_yearly_merge
from tallywise.jobs.retail.lifetime import (
    lifetime_summary,
    lifetime_value_backtest,
    lifetime_value_segments,
    purchase_count_calibration,
    purchase_forecast_leaders,
    purchase_model_fit,
    spend_model_fit,
    value_by_rfm_segment,
)
from tallywise.jobs.retail.lines import (
    invoice_totals,
    retail_profile_approx,
    top_products,
)
from tallywise.jobs.retail.loading import load_invoice_files
from tallywise.jobs.retail.rfm import (
    customer_clusters,
    customer_frequency_ranks,
    rfm_scores_approx,
    rfm_segment_profile,
    rfm_segments,
)

__all__ = [
    "customer_clusters",
    "customer_frequency_ranks",
    "invoice_totals",
    "lifetime_summary",
    "lifetime_value_backtest",
    "lifetime_value_segments",
    "load_invoice_files",
    "purchase_count_calibration",
    "purchase_forecast_leaders",
    "purchase_model_fit",
    "retail_profile_approx",
    "rfm_scores_approx",
    "rfm_segment_profile",
    "rfm_segments",
    "rfm_yearly_merge",
    "spend_model_fit",
    "top_products",
    "value_by_rfm_segment",
]
