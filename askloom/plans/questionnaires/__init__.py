"""Jobs on questionnaire definitions."""
