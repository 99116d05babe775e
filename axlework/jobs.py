"""Re-exports all jobs from a single module, e.g. ``jobs.listing_cleaning_run(spark, folder)``."""

from axlework.plans.driving.routes import (
    route_geometry,
    route_resampling,
    route_smoothing,
)
from axlework.plans.driving.trips import (
    best_trip_trajectories,
    generation_history,
    trip_fitness,
    trip_progress,
    trip_route_projection,
    trip_sensor_rays,
    trip_stuck_runs,
)
from axlework.plans.evaluation.sentiment import (
    sentiment_classification_report,
    sentiment_error_analysis,
    sentiment_sample_predictions,
)
from axlework.plans.evaluation.signs import (
    sign_classification_report,
    sign_confused_pairs,
    sign_confusion_matrix,
    sign_decisions,
    sign_misclassified_examples,
)
from axlework.plans.fleet.dataset import fleet_dataset
from axlework.plans.fleet.requests import fleet_request_validation
from axlework.plans.fleet.training import fleet_batch_scoring, fleet_tracked_training
from axlework.plans.fuel.exploration import (
    fuel_boxplot_stats,
    fuel_correlation_matrix,
    fuel_density_curves,
    fuel_eda_report,
    fuel_histograms,
    fuel_scatter_grid,
)
from axlework.plans.fuel.scoring import (
    fuel_batch_scoring,
    fuel_csv_scoring,
    fuel_spec_scoring,
)
from axlework.plans.listings.cleaning import (
    listing_capping_boxplots,
    listing_cleaning_report,
    listing_cleaning_run,
    listing_density_curves,
    listing_feature_matrix,
    listing_missing_before_after,
    listing_scaling_comparison,
)
from axlework.plans.listings.encoding import listing_numeric_transform, listing_one_hot
from axlework.plans.listings.features import listing_features, listing_record_features
from axlework.plans.listings.leakage import (
    listing_fit_audit,
    listing_holdout_folds,
    listing_leakage_check,
    listing_split_overlap,
)
from axlework.plans.listings.profiles import (
    listing_outlier_report,
    listing_profile,
    listing_profile_approx,
    listing_top_values,
    listing_winsorize_approx,
)
from axlework.plans.pedestrians.evaluation import (
    detection_calibrated_run,
    detection_outcomes,
    detection_threshold_sweep,
    pedestrian_detections,
    pedestrian_evaluation_run,
)
from axlework.plans.pedestrians.scenes import scene_ground_truth, scene_seeded_sample
from axlework.plans.pedestrians.streets import (
    pedestrian_pixel_detection,
    street_detection_run,
    street_gradient_blocks,
)
from axlework.plans.price.target import price_histogram, price_target_summary
from axlework.plans.reviews.corpus import (
    review_cleaning_stats,
    review_corpus_cleaning,
    review_length_histogram,
    review_text_normalization,
)
from axlework.plans.reviews.sentiment import (
    sentiment_batch_scoring,
    sentiment_file_scoring,
    sentiment_model_training,
)
from axlework.plans.reviews.sequences import (
    review_sequences,
    review_three_way_split,
    review_vocabulary,
)
from axlework.plans.signs.dataset import (
    sign_class_weights,
    sign_dataset_index,
    sign_image_augmentation,
    sign_image_tensors,
)
from axlework.plans.signs.training import (
    sign_augmented_training,
    sign_batch_scoring,
    sign_class_probabilities,
    sign_model_training,
)
from axlework.plans.tracking.runs import (
    best_epoch_per_run,
    best_run_per_metric,
    training_curves,
)
from axlework.streaming.corrections import detection_totals_stream, trip_progress_stream
from axlework.streaming.ledgers import (
    listing_incremental_load,
    request_rejects_stream,
    run_ledger_upsert,
)
from axlework.streaming.scoring import (
    failure_stream_scoring,
    fleet_request_scoring_stream,
)

__all__ = [name for name in dir() if not name.startswith("_")]
