"""Exploratory data analysis (EDA) of an extract: schema, missing values, distributions and correlations."""
