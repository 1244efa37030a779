"""Readers: bronze tables, landing files and catalogue discovery."""
