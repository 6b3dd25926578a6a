"""Predict which ad clicks lead to an install, using Spark DataFrames end to end."""

from clickscore.operators.prediction import Scorer
from clickscore.plans.scoring import score_each_click, score_files, score_profiles
from clickscore.plans.training import (
    TrainingOptions,
    resume_training,
    train_from_files,
    train_models,
)
from clickscore.plans.uploads import score_landing_folder, score_uploads
from clickscore.sources.click_csv import read_clicks
from clickscore.sources.mllib_models import MllibStore
from clickscore.sources.model_store import ModelStore

__all__ = [
    "MllibStore",
    "ModelStore",
    "Scorer",
    "TrainingOptions",
    "read_clicks",
    "resume_training",
    "score_each_click",
    "score_files",
    "score_landing_folder",
    "score_profiles",
    "score_uploads",
    "train_from_files",
    "train_models",
]
