"""Render, validate and compare item definitions, and publish them to workspaces."""
