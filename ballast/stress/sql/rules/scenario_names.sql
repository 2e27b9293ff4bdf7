SELECT unnest(['base', 'mild', 'medium', 'severe']) AS scenario
