-- Each classifier run's accuracy and weighted F1, kept current as its scored rows arrive.
{{evaluate_predictions}}
