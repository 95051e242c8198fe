"""Models that go beyond rule-based cleaning: catalog imputation, forecasting and segmentation."""
