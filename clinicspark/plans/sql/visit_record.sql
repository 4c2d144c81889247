-- one nested record per visit: medical record fields and its sorted child lists
WITH m AS (
  SELECT md.registration_id,
         LIST({'detail_id': md.detail_id, 'drug_name': CASE WHEN d.drug_id IS NULL THEN 'N/A' ELSE d.name END,
               'specification': d.specification, 'quantity': md.quantity, 'usage': d.usage,
               'frequency': d.frequency} ORDER BY md.detail_id) AS medications
  FROM medication_detail md LEFT JOIN drug d ON d.drug_id = md.drug_id GROUP BY md.registration_id
), c AS (
  SELECT cd.registration_id,
         LIST({'check_id': cd.check_id, 'item_name': i.name,
               'result_label': CASE WHEN cd.result IS NULL OR cd.result = '' THEN '未完成' ELSE cd.result END}
              ORDER BY cd.check_id) AS checks
  FROM check_detail cd LEFT JOIN check_item i ON i.item_id = cd.item_id GROUP BY cd.registration_id
), p AS (
  SELECT registration_id,
         LIST({'payment_id': payment_id, 'fee_type': fee_type, 'insurance_amount': insurance_amount,
               'self_pay_amount': self_pay_amount, 'pay_status': pay_status, 'pay_time': pay_time}
              ORDER BY payment_id) AS payments
  FROM payment GROUP BY registration_id
)
SELECT r.registration_id, mr.visit_time, mr.chief_complaint, mr.present_illness, mr.past_history,
       mr.allergy_history, mr.physical_exam, mr.diagnosis, mr.suggestion,
       COALESCE(m.medications, []) AS medications, COALESCE(c.checks, []) AS checks,
       COALESCE(p.payments, []) AS payments
FROM registration r LEFT JOIN medical_record mr ON mr.registration_id = r.registration_id
LEFT JOIN m ON m.registration_id = r.registration_id LEFT JOIN c ON c.registration_id = r.registration_id
LEFT JOIN p ON p.registration_id = r.registration_id
