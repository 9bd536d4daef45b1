"""Models fitted to the ticket fact table: imputation, forecasting, clustering and change point detection."""
