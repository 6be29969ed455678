"""Forecasting monthly prescribing and dispensing cost.

Individual series are too short to train on, so each feed has one global model trained across all of its products.
"""
