"""Models that impute missing catalog data or segment artists. Each runs training and inference in one job."""
